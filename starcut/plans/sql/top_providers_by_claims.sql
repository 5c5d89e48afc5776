WITH c AS (
    SELECT providerid, count(*) AS claims FROM claim_records WHERE providerid IS NOT NULL GROUP BY providerid
)
SELECT (row_number() OVER (ORDER BY claims DESC, providerid ASC))::INTEGER AS rank, providerid, claims,
       claims / (SELECT count(*) FROM claim_records)::DOUBLE AS share
FROM c ORDER BY claims DESC, providerid ASC LIMIT 10
