"""The federation's data model: feeds, entities and calendar."""
