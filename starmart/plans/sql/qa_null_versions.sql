-- Reports with at least one unstamped version.
SELECT pcr_number, count(*) AS n_versions, count(*) FILTER (WHERE last_modified IS NULL) AS n_null_versions,
  max(last_modified) AS max_version
FROM pcr_incidents GROUP BY pcr_number HAVING count(*) FILTER (WHERE last_modified IS NULL) > 0
