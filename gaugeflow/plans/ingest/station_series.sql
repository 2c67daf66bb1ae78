-- The series name of each listed site's stage and flow.
SELECT site_id, basin_id, '00060' AS code, site_role || '_flow' AS series FROM stations
UNION ALL
SELECT site_id, basin_id, '00065', site_role || '_height' FROM stations
