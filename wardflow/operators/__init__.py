"""DataFrame transformations: cleaning steps, KPIs, and the skew-resistant utilities they build on."""
