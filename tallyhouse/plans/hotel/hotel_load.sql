WITH sound AS (
    SELECT DISTINCT *
    FROM hotel_records
    WHERE entity_id IS NOT NULL AND CASE entity
        WHEN 'position' THEN length(name) <= 100
        WHEN 'room_category' THEN length(name) <= 100 AND price >= 0
        WHEN 'staff' THEN length(last_name) <= 100 AND length(first_name) <= 100
                          AND coalesce(length(middle_name), 0) <= 100
        WHEN 'room' THEN floor_number IS NOT NULL
    END
), keyed AS (
    SELECT * FROM sound QUALIFY record_id = min(record_id) OVER (PARTITION BY entity, entity_id)
), uniquely_named AS (
    SELECT * FROM keyed QUALIFY record_id = min(record_id) OVER (PARTITION BY entity, lower(rtrim(name, ' ')))
), positions AS (
    SELECT *, row_number() OVER (ORDER BY record_id) AS key FROM uniquely_named WHERE entity = 'position'
), categories AS (
    SELECT *, row_number() OVER (ORDER BY record_id) AS key FROM uniquely_named WHERE entity = 'room_category'
), staff AS (
    SELECT person.entity_id, person.last_name, positions.key AS position_id, positions.name AS position_name,
           row_number() OVER (ORDER BY person.record_id) AS key
    FROM keyed AS person LEFT JOIN positions ON positions.entity_id = person.position_id
    WHERE person.entity = 'staff' AND (person.position_id IS NULL OR positions.key IS NOT NULL)
)
SELECT row_number() OVER (ORDER BY room.record_id) AS room_id, room.record_id, room.floor_number,
       categories.key AS room_category_id, categories.name AS category_name, categories.price,
       staff.key AS employee_id, staff.last_name, staff.position_id, staff.position_name
FROM keyed AS room
LEFT JOIN categories ON categories.entity_id = room.category_id
LEFT JOIN staff ON staff.entity_id = room.maid_employee_id
WHERE room.entity = 'room'
  AND (room.category_id IS NULL OR categories.key IS NOT NULL)
  AND (room.maid_employee_id IS NULL OR staff.key IS NOT NULL)
