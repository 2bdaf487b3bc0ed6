-- The result of localize_geography without the postcode, whose last two digits come from a hash.
WITH geo AS (SELECT * FROM master_data WHERE kind = 'geo' QUALIFY sk = min(sk) OVER (PARTITION BY code))
SELECT c_customer_sk, sk IS NOT NULL AS localized, if(sk IS NULL, c.ca_state, state) AS ca_state,
       if(sk IS NULL, c.ca_city, name) AS ca_city, zip_prefix
FROM customer_dim c LEFT JOIN geo ON code = coalesce(trim(c.ca_state, ' '), '(null)')
