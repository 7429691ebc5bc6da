"""Record linkage for related claims and members with different ids."""
