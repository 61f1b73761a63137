"""Change feed of appended raw orders and the streaming audit job over it."""
