"""Column expressions: cleaning rules and calendar attributes, all JVM-side."""
