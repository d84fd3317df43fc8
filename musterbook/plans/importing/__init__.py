"""Full snapshot imports: check the version, load all 19 tables in dependency order and publish one commit."""
