"""Column expressions for parsing sheet cells and file names, all evaluated in the JVM."""
