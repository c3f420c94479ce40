SELECT * FROM new_facts
