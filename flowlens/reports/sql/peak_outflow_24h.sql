-- uses: all_flows
SELECT exchange, period_end, inflow / 1e18 AS eth_inflow, outflow / 1e18 AS eth_outflow,
       (outflow - inflow) / 1e18 AS net_outflow_eth, flow_count
FROM (SELECT exchange, block_time AS period_end, sum(wei_in) OVER span AS inflow, sum(wei_out) OVER span AS outflow,
             count(*) OVER span AS flow_count
      FROM all_flows
      WINDOW span AS (PARTITION BY exchange ORDER BY epoch_us(block_time) RANGE 86399999999 PRECEDING))
QUALIFY row_number() OVER (PARTITION BY exchange ORDER BY outflow - inflow DESC, period_end) = 1
