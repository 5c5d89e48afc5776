WITH t AS (
    SELECT nullif(regexp_replace(record_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS record_id,
           nullif(regexp_replace(memberid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS memberid,
           nullif(regexp_replace(providerid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS providerid,
           nullif(regexp_replace(claimid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS claimid,
           nullif(regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS pos
    FROM claim_records
),
c AS (
    SELECT *,
           CASE WHEN regexp_full_match(record_id, '[+-]?[0-9]+') THEN TRY_CAST(record_id AS BIGINT) END AS record_id_v,
           CASE WHEN regexp_full_match(pos, '[+-]?[0-9]+') THEN TRY_CAST(pos AS INTEGER) END AS pos_v
    FROM t
)
SELECT record_id_v AS record_id, memberid, providerid, claimid, pos_v AS pos
FROM c
WHERE (record_id IS NULL OR record_id_v IS NOT NULL) AND (pos IS NULL OR pos_v IS NOT NULL)
