SELECT * FROM menus_bronze
UNION ALL BY NAME
SELECT * FROM unloaded_menus
