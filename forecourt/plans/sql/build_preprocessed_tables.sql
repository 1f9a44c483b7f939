SELECT * FROM preprocessed
