WITH transfers AS (
    SELECT member_id, start_date, club_id AS to_club_id,
           lag(club_id) OVER (PARTITION BY member_id ORDER BY start_date, affiliation_id)
               AS from_club_id
    FROM current_affiliations
    QUALIFY from_club_id <> to_club_id
), flows AS (
    SELECT from_club_id, to_club_id, count(*) AS n_transfers,
           count(DISTINCT member_id) AS n_members, max(start_date) AS last_transfer_on
    FROM transfers
    GROUP BY ALL
), counties AS (
    SELECT club_id, county_name FROM current_clubs JOIN current_addresses USING (address_id)
)
SELECT f.from_club_id, f.to_club_id, f.n_transfers, f.n_members,
       f.n_transfers - coalesce(back.n_transfers, 0) AS net_transfers, f.last_transfer_on,
       giver.county_name = taker.county_name AS same_county
FROM flows AS f
LEFT JOIN flows AS back ON back.from_club_id = f.to_club_id AND back.to_club_id = f.from_club_id
LEFT JOIN counties AS giver ON giver.club_id = f.from_club_id
LEFT JOIN counties AS taker ON taker.club_id = f.to_club_id
