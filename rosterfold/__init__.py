"""Contact entity resolution on Spark: builds one golden record per person from company rosters."""
