"""DataFrame functions: star builders, audits, reports, sketches, geography and models."""
