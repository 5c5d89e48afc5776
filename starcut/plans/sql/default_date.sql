SELECT memberid, coalesce(dob, '2099-12-31') AS dob FROM member_store
