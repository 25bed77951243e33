"""Pure, row-level column expressions that run entirely in the JVM."""
