import sys

from ballpark.cli import main

sys.exit(main())
