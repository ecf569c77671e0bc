"""Feed operators: extract shapes, schema listings, profiling, staging, assembly, audit, publish."""
