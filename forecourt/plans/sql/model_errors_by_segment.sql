SELECT * FROM model_errors
