WITH compared (table_name, record_id, kept_drop_date, current_drop_date, names) AS (
    SELECT 'addresses', address_id, k.drop_date, c.drop_date, [
        if(k.country IS DISTINCT FROM c.country, 'country', NULL),
        if(k.county_name IS DISTINCT FROM c.county_name, 'county_name', NULL),
        if(k.latitude IS DISTINCT FROM c.latitude, 'latitude', NULL),
        if(k.longitude IS DISTINCT FROM c.longitude, 'longitude', NULL),
        if(k.municipality_name IS DISTINCT FROM c.municipality_name, 'municipality_name', NULL),
        if(k.postal_code IS DISTINCT FROM c.postal_code, 'postal_code', NULL),
        if(k.street_address IS DISTINCT FROM c.street_address, 'street_address', NULL)
    ]
    FROM first_addresses AS k JOIN current_addresses AS c USING (address_id)
    UNION ALL
    SELECT 'clubs', club_id, k.drop_date, c.drop_date, [
        if(k.address_id IS DISTINCT FROM c.address_id, 'address_id', NULL),
        if(k.club_name IS DISTINCT FROM c.club_name, 'club_name', NULL),
        if(k.club_type IS DISTINCT FROM c.club_type, 'club_type', NULL),
        if(k.created_at IS DISTINCT FROM c.created_at, 'created_at', NULL),
        if(k.decommissioned_date IS DISTINCT FROM c.decommissioned_date,
           'decommissioned_date', NULL),
        if(k.division IS DISTINCT FROM c.division, 'division', NULL),
        if(k.founded_year IS DISTINCT FROM c.founded_year, 'founded_year', NULL),
        if(k.installed_date IS DISTINCT FROM c.installed_date, 'installed_date', NULL),
        if(k.is_active IS DISTINCT FROM c.is_active, 'is_active', NULL),
        if(k.is_monitored IS DISTINCT FROM c.is_monitored, 'is_monitored', NULL),
        if(k.sport_type_ids IS DISTINCT FROM c.sport_type_ids, 'sport_type_ids', NULL),
        if(k.station_id IS DISTINCT FROM c.station_id, 'station_id', NULL),
        if(k.website IS DISTINCT FROM c.website, 'website', NULL)
    ]
    FROM first_clubs AS k JOIN current_clubs AS c USING (club_id)
    UNION ALL
    SELECT 'competitions', competition_id, k.drop_date, c.drop_date, [
        if(k.address_id IS DISTINCT FROM c.address_id, 'address_id', NULL),
        if(k.capacity IS DISTINCT FROM c.capacity, 'capacity', NULL),
        if(k.created_at IS DISTINCT FROM c.created_at, 'created_at', NULL),
        if(k.end_date IS DISTINCT FROM c.end_date, 'end_date', NULL),
        if(k.entry_fee_nok IS DISTINCT FROM c.entry_fee_nok, 'entry_fee_nok', NULL),
        if(k.host_club_id IS DISTINCT FROM c.host_club_id, 'host_club_id', NULL),
        if(k.is_outdoor IS DISTINCT FROM c.is_outdoor, 'is_outdoor', NULL),
        if(k.level IS DISTINCT FROM c.level, 'level', NULL),
        if(k.name IS DISTINCT FROM c.name, 'name', NULL),
        if(k.prize_pool_nok IS DISTINCT FROM c.prize_pool_nok, 'prize_pool_nok', NULL),
        if(k.registration_deadline IS DISTINCT FROM c.registration_deadline,
           'registration_deadline', NULL),
        if(k.sport_type_id IS DISTINCT FROM c.sport_type_id, 'sport_type_id', NULL),
        if(k.start_date IS DISTINCT FROM c.start_date, 'start_date', NULL),
        if(k.status IS DISTINCT FROM c.status, 'status', NULL),
        if(k.updated_at IS DISTINCT FROM c.updated_at, 'updated_at', NULL),
        if(k.venue IS DISTINCT FROM c.venue, 'venue', NULL)
    ]
    FROM first_competitions AS k JOIN current_competitions AS c USING (competition_id)
    UNION ALL
    SELECT 'results', result_id, k.drop_date, c.drop_date, [
        if(k.corrected_at IS DISTINCT FROM c.corrected_at, 'corrected_at', NULL),
        if(k.notes IS DISTINCT FROM c.notes, 'notes', NULL),
        if(k.participation_id IS DISTINCT FROM c.participation_id, 'participation_id', NULL),
        if(k.recorded_at IS DISTINCT FROM c.recorded_at, 'recorded_at', NULL),
        if(k.score IS DISTINCT FROM c.score, 'score', NULL),
        if(k.time_seconds IS DISTINCT FROM c.time_seconds, 'time_seconds', NULL)
    ]
    FROM first_results AS k JOIN current_results AS c USING (result_id)
)
SELECT * EXCLUDE (names),
       list_sort(list_filter(names, lambda name: name IS NOT NULL)) AS changed_columns
FROM compared
WHERE list_count(names) > 0
