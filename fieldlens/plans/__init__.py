"""Plans: wiring raw exports to cleaned tables and reports, whole refreshes and enrichment."""
