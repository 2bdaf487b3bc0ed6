-- How many items pick_exchange_variants can choose from for each line.
SELECT rl_line_id, rl_item_sk,
       (SELECT count(*) FROM item_dim own JOIN item_dim other ON trim(own.i_class, ' ') = trim(other.i_class, ' ')
        WHERE own.i_item_sk = rl_item_sk AND other.i_item_sk <> rl_item_sk) AS candidates
FROM return_request_line
WHERE rl_requested_resolution = 'exchange'
