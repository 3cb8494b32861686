WITH {decoded}, p AS (
  SELECT msg_offset, published_at,
    CASE WHEN regexp_full_match(published_at, {iso}) THEN try_cast(published_at AS TIMESTAMPTZ) END AS published_ts
  FROM decoded)
SELECT msg_offset, published_at, published_ts, published_ts IS NOT NULL AS parsed FROM p
