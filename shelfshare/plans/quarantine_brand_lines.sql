SELECT DISTINCT line_id, ingested_at, datestr,
       CASE WHEN datestr IS NULL OR datestr = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM brand_lines
WHERE datestr IS NULL
   OR NOT regexp_full_match(datestr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(datestr, '%Y-%m-%d') IS NULL
