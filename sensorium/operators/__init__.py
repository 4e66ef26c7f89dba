"""DataFrame transforms shared by batch and streaming jobs: decoding, fusion, production, answer checks, situations and the model runner."""
