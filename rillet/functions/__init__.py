"""Native column expressions: number parsing, CSV line splitting, seeded splits."""
