WITH c AS (
    SELECT memberid, count(*) AS claims FROM claim_records WHERE memberid IS NOT NULL GROUP BY memberid
)
SELECT (row_number() OVER (ORDER BY claims DESC, memberid ASC))::INTEGER AS rank, memberid, claims,
       claims / (SELECT count(*) FROM claim_records)::DOUBLE AS share
FROM c ORDER BY claims DESC, memberid ASC LIMIT 10
