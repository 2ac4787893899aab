SELECT * FROM natural_fact
