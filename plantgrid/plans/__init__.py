"""Jobs over a folder of the plant's tables: each reads the tables it needs, composes the
stages and returns the result, writing what the job has to leave behind."""
