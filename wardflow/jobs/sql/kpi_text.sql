regexp_replace(@::DECIMAL(24, 6)::VARCHAR, '(\.\d+?)0+$', '\1')
