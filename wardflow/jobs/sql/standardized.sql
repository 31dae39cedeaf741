lower($trimmed(@))
