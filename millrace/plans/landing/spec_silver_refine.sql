-- uses: flood_rows
SELECT flood.* FROM flood_rows WHERE folder = 'incoming/flood' AND flood.OBJECTID IS NOT NULL
