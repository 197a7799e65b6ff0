-- uses: flood_rows
SELECT flood.* FROM flood_rows WHERE folder = 'downloaded' AND flood.OBJECTID IS NOT NULL
