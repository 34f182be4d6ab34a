"""Reading and writing: table schemas, exports, the versioned store and the shop database."""
