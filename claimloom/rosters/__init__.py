"""Patient rosters: cleanup, program enrollment, provider lookups and patient identity resolution."""
