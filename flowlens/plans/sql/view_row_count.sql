SELECT count(*) AS n FROM series_flows
