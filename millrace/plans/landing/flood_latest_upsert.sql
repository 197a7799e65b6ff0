-- uses: flood_rows
SELECT flood.*, file_path, line_no
FROM flood_rows
WHERE folder = 'incoming/flood' AND flood.OBJECTID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flood.OBJECTID ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
