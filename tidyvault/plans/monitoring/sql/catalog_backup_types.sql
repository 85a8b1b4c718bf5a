SELECT catalog_id, type_code,
       coalesce(MAP {'D': 'FULL', 'I': 'DIFFERENTIAL', 'L': 'LOG'}[type_code], type_code)
           AS backup_type
FROM backup_catalog
