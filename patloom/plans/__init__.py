"""Patent business logic, implemented as DataFrame transformations."""
