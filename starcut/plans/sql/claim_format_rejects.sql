WITH f AS (
    SELECT record_id, memberid, providerid, claimid, pos,
           list_filter([CASE WHEN NOT coalesce(regexp_full_match(record_id, '\d+'), false) THEN 'record_id' END,
                        CASE WHEN NOT coalesce(regexp_full_match(memberid, '^\w+$'), false) THEN 'memberid' END,
                        CASE WHEN NOT coalesce(regexp_full_match(providerid, '\d{10}'), false) THEN 'providerid' END,
                        CASE WHEN NOT coalesce(regexp_full_match(claimid, '\d{10}'), false) THEN 'claimid' END,
                        CASE WHEN NOT coalesce(regexp_full_match(pos, '1[1-5]'), false) THEN 'pos' END],
                       lambda x: x IS NOT NULL) AS reasons
    FROM claim_records
)
SELECT * FROM f WHERE len(reasons) > 0
