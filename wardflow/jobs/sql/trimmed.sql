nullif(regexp_replace(@::VARCHAR, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '')
