WITH valid AS (
    SELECT DISTINCT record_id, memberid, providerid, claimid, pos
    FROM claim_records
    WHERE regexp_full_match(record_id, '\d+') AND regexp_full_match(memberid, '^\w+$') AND regexp_full_match(providerid, '\d{10}')
      AND regexp_full_match(claimid, '\d{10}') AND regexp_full_match(pos, '1[1-5]')
),
codes AS (SELECT pos, count(*) / (SELECT count(*) FROM valid) AS share FROM valid GROUP BY pos),
providers AS (SELECT providerid, count(*) AS claims, count(DISTINCT memberid) AS patients FROM valid GROUP BY providerid),
found AS (SELECT providerid, pos, count(*) AS n FROM valid GROUP BY providerid, pos)
SELECT p.providerid, p.claims, p.patients,
       sum((coalesce(n, 0) - p.claims * share) * (coalesce(n, 0) - p.claims * share) / (p.claims * share)) AS deviation
FROM providers p CROSS JOIN codes c LEFT JOIN found f ON f.providerid = p.providerid AND f.pos = c.pos
GROUP BY p.providerid, p.claims, p.patients
