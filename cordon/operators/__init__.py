"""DataFrame-to-DataFrame transformations: conform, validate, de-duplicate, zones, marts,
answers, dashboards, profiling, weather, policies and release checks."""
