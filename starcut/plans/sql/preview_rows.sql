SELECT * FROM member_store ORDER BY memberid COLLATE "C" LIMIT 20
