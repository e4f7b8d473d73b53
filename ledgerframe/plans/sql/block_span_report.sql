-- Block and time bounds of 2024-01-10 with a one-day span.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-11') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
)
SELECT struct_pack(low := sp.lo, high := sp.hi) AS blockspan,
       struct_pack(low := to_timestamp((((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000) / 1000000),
                   high := to_timestamp((((DATE '2024-01-11') - DATE '1970-01-01') * 86400000000) / 1000000)) AS timespan
FROM sp
