WITH records AS (
    SELECT DISTINCT *, entity IN ('position', 'room_category') AS named, entity = 'staff' AS staff
    FROM hotel_records
    WHERE entity IN ('position', 'room_category', 'staff', 'room')
), checked AS (
    SELECT record_id, entity, entity_id,
        entity_id IS NULL AS "required entity_id",
        named AND name IS NULL AS "required name",
        entity = 'room_category' AND price IS NULL AS "required price",
        staff AND last_name IS NULL AS "required last_name",
        staff AND first_name IS NULL AS "required first_name",
        entity = 'room' AND floor_number IS NULL AS "required floor_number",
        named AND length(name) > 100 AS "length name",
        staff AND length(last_name) > 100 AS "length last_name",
        staff AND length(first_name) > 100 AS "length first_name",
        staff AND length(middle_name) > 100 AS "length middle_name",
        count(entity_id) OVER (PARTITION BY entity, entity_id) > 1 AS "primary_key entity_id",
        named AND count(name) OVER (PARTITION BY entity, lower(rtrim(name, ' '))) > 1 AS "unique name",
        entity = 'room_category' AND price < 0 AS "check price",
        staff AND position_id IS NOT NULL
            AND NOT EXISTS (FROM records WHERE entity = 'position' AND entity_id = own.position_id)
            AS "foreign_key position_id",
        entity = 'room' AND category_id IS NOT NULL
            AND NOT EXISTS (FROM records WHERE entity = 'room_category' AND entity_id = own.category_id)
            AS "foreign_key category_id",
        entity = 'room' AND maid_employee_id IS NOT NULL
            AND NOT EXISTS (FROM records WHERE entity = 'staff' AND entity_id = own.maid_employee_id)
            AS "foreign_key maid_employee_id"
    FROM records AS own
)
SELECT record_id, entity, entity_id, split_part(finding, ' ', 1) AS rule, split_part(finding, ' ', 2) AS column_name
FROM (UNPIVOT checked ON COLUMNS(' ') INTO NAME finding VALUE broken)
WHERE broken
