SELECT * FROM sequences
