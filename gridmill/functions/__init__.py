"""Column expressions for cells, labels, bounding boxes and file names. All run natively in the JVM."""
