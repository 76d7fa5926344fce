"""Plans: table specs, the warehouse writer, the ETL jobs, analytics and checks."""
