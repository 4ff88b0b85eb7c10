-- uses: all_flows
SELECT trace_id, block_number, block_time, direction, exchange, wallet, counterparty, value_wei FROM all_flows
