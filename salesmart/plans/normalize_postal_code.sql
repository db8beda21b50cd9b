-- Postcodes of postal relations, normalised by their country.
SELECT relation_id, tags['addr:postcode'] AS raw, tags['is_in:country'] AS country,
       CASE WHEN tags['is_in:country'] = 'United States'
                THEN split_part(tags['addr:postcode'], '-', 1)
            WHEN tags['is_in:country'] IN ('Canada', 'United Kingdom')
                THEN upper(replace(tags['addr:postcode'], ' ', ''))
            ELSE tags['addr:postcode'] END AS code
FROM osm_relations WHERE tags['addr:postcode'] IS NOT NULL
