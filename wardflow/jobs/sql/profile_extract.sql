SELECT * FROM $profile_cardinality POSITIONAL JOIN $profile_missing
