-- Each current offer against all others of its district and room count with 0.9 to 1.1 times its surface.
WITH keyed AS (
    SELECT *, lower(strip_accents(rtrim(link))) AS lk FROM offer_history
), latest AS (
    SELECT lk, max(upload_date) AS mx FROM keyed GROUP BY lk
), offers AS (
    SELECT id, district, num_rooms, surface, CAST(price AS DOUBLE) / CAST(surface AS DOUBLE) AS v
    FROM keyed JOIN latest ON keyed.lk = latest.lk AND upload_date = mx
    WHERE price > 0 AND surface > 0 AND district IS NOT NULL AND num_rooms IS NOT NULL
)
SELECT a.id, any_value(a.v) AS price_per_m2, count(b.id) AS comparables,
       avg(b.v) AS mean_price_per_m2, any_value(a.v) / avg(b.v) AS price_ratio
FROM offers a LEFT JOIN offers b
  ON a.id <> b.id AND a.district = b.district AND a.num_rooms = b.num_rooms
 AND b.surface * 10 >= a.surface * 9 AND b.surface * 10 <= a.surface * 11
GROUP BY a.id
