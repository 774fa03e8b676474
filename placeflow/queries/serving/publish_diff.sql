WITH compared AS (
    SELECT new.id, old.restaurant_id, flatten([
        if(new.address IS DISTINCT FROM old.address, ['address'], []),
        if(new.category IS DISTINCT FROM old.category, ['category'], []),
        if(new.city IS DISTINCT FROM old.city, ['city'], []),
        if(new.cluster IS DISTINCT FROM old.cluster, ['cluster'], []),
        if(new.image_url IS DISTINCT FROM old.image_url, ['image_url'], []),
        if(new.name IS DISTINCT FROM old.name, ['name'], []),
        if(new.phone IS DISTINCT FROM old.phone, ['phone'], []),
        if(new.rating IS DISTINCT FROM old.rating, ['rating'], []),
        if(new.rec_balanced IS DISTINCT FROM old.rec_balanced, ['rec_balanced'], []),
        if(new.rec_convenience IS DISTINCT FROM old.rec_convenience, ['rec_convenience'], []),
        if(new.rec_quality IS DISTINCT FROM old.rec_quality, ['rec_quality'], []),
        if(new.region IS DISTINCT FROM old.region, ['region'], []),
        if(new.waiting IS DISTINCT FROM old.waiting, ['waiting'], []),
        if(new.x IS DISTINCT FROM old.x, ['x'], []),
        if(new.y IS DISTINCT FROM old.y, ['y'], [])
    ]) AS differing
    FROM {map_search} new FULL JOIN app_places old ON new.id = old.restaurant_id
)
SELECT coalesce(id, restaurant_id) AS restaurant_id,
    CASE
        WHEN compared.restaurant_id IS NULL THEN 'insert'
        WHEN id IS NULL THEN 'stale'
        WHEN len(differing) > 0 THEN 'update'
        ELSE 'same'
    END AS action,
    if(action = 'update', differing, []) AS changed_columns
FROM compared
