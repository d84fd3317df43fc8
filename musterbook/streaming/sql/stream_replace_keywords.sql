SELECT * FROM load_keywords
