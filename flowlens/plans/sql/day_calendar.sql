SELECT DISTINCT day FROM series_flows
