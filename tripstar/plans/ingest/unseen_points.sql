-- The first mention, in each role, of each point that fits the dimension and isn't in it.
-- uses: mentions
SELECT *, (SELECT coalesce(max(id), 0) FROM dim_location) AS highest_id
FROM mentions ANTI JOIN dim_location USING (longitude, latitude)
WHERE length(longitude) <= 25 AND length(latitude) <= 25 AND coalesce(length(region), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY longitude, latitude, role ORDER BY row_seq) = 1
