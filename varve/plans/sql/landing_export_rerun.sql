SELECT 'addresses/' || drop_date || '/' || owner AS folder,
       count(*) AS n_rows,
       count(DISTINCT address_id) AS n_ids,
       max(landed_at) AS last_landed_at
FROM (SELECT *, if(drop_owner IN ('members', 'clubs'), drop_owner, 'seed') AS owner FROM addresses)
WHERE owner <> 'clubs' OR landed_at::DATE <= drop_date
GROUP BY folder
