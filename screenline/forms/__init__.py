"""Form-level jobs: unpacking observations, decoding fields and checking catalog coverage."""
