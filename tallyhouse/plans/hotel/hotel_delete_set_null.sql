WITH records AS (
    SELECT DISTINCT *, CASE entity
        WHEN 'position' THEN lower(rtrim(name, ' ')) = 'night porter'
        WHEN 'room_category' THEN price > 500
        WHEN 'staff' THEN lower(rtrim(last_name, ' ')) = 'velmorin'
    END AS deleted
    FROM hotel_records
), gone AS (
    SELECT entity AS kind, entity_id AS id FROM records WHERE deleted
)
SELECT record_id, entity, entity_id,
       if(entity = 'staff' AND position_id IN (SELECT id FROM gone WHERE kind = 'position'), NULL, position_id)
           AS position_id,
       if(entity = 'room' AND category_id IN (SELECT id FROM gone WHERE kind = 'room_category'), NULL, category_id)
           AS category_id,
       if(entity = 'room' AND maid_employee_id IN (SELECT id FROM gone WHERE kind = 'staff'), NULL, maid_employee_id)
           AS maid_employee_id
FROM records
WHERE deleted IS NOT TRUE
