"""``DataFrame -> DataFrame`` transformations. They pass extra columns through and leave writing output to the jobs."""
