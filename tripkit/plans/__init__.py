"""Jobs built from the operators: layered pipeline, loads, analytics, API and files."""
