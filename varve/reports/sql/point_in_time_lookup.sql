SELECT participation_id, entry.drop_date, entry.member_id, member_rk,
       version.drop_date AS member_valid_from, last_name, address_id
FROM daily_participation AS entry
ASOF LEFT JOIN (SELECT *, xxhash64(member_id) AS member_rk FROM daily_members) AS version
    ON version.member_id = entry.member_id AND version.drop_date <= entry.drop_date
