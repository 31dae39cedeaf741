coalesce((SELECT canonical_value FROM label_mappings WHERE label_field = 'department' AND raw_value = $standardized(@)),
         'Unknown_Department')
