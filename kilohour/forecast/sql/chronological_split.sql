SELECT market_id, date_time, row_index, split FROM {{split_rows}}
